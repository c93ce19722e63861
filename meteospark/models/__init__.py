"""Model training: preprocessing, regressors, hyperparameter tuning and explainability."""
