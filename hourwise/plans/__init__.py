"""The rental domain: models, reports, analysis, file loads and the daily ELT run."""
