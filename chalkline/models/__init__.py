"""Statistical models of projects, scores and remarks, trained and applied on the cluster."""
