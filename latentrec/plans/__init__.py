"""The jobs: training, evaluation, saved-model scoring, raw-line ingest and profiles."""
