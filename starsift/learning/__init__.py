"""Models trained on stored reviews to reduce the number of paid LLM calls."""
