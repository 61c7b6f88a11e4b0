"""Model explainability: per-row Shapley values and per-feature permutation importance."""
