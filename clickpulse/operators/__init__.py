"""``DataFrame -> DataFrame`` operators for sessions, categories, sampling, funnel, areas and ads."""
