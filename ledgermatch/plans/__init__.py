"""Multi-rule runs: catalog resolution, the rule waterfall and whole-group jobs."""
