"""Fitted models: latent components, classifiers, and the persisted model that combines them."""
