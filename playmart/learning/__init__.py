"""Machine learning models of listeners and songs. Predictive ones are evaluated on held-out data."""
