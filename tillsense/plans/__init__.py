"""Jobs: the batch refresh, incremental flows and per-report entry points."""
