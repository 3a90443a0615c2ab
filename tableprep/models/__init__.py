"""Model-based imputation and recommendations, as alternatives to constants and rules."""
