"""Preparation pipelines: step configuration, fitted state, and the jobs that persist both."""
