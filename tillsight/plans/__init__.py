"""DataFrame plans of the analytics jobs and the stored pipeline stages."""
