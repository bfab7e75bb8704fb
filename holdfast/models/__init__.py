"""Fitted artifacts: feature definitions, trained models, explainers and the bundle that packages them."""
