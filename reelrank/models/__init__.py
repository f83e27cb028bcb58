"""Latent factor models: training, persistence, scoring and recommendation."""
