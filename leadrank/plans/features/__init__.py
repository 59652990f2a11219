"""Lead features and the feature matrix."""
