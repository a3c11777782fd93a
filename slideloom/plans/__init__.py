"""End-to-end pipelines that chain operators and checkpoint their stages so an interrupted job can resume."""
