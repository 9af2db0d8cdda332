"""Multi-step plans: warehouse loads and appends, the summary store and the dashboard batch."""
