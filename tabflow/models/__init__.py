"""MLlib workflows: fold-wise fitting, out-of-fold and averaged predictions,
ridge / boosted trees / forests, tuning, nested cross-validation, stacking,
blending and feature selection."""
