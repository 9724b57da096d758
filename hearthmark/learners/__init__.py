"""Learners that fit one model per cross-validation fold on the development set."""
