"""Fitted per-fold models that can be saved, reloaded and used to score homes."""
