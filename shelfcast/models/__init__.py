"""Data splitting, feature scaling, training and evaluation for the demand models."""
