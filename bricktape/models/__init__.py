"""Statistical estimators and models that complement the rule-based checks and simple averages."""
