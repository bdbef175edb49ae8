"""Binary classification with MLlib's tree ensembles: features, training, scoring, tuning and model persistence."""
