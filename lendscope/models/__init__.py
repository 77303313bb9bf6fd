"""Training, tuning, persistence and scoring of loan default classifiers with MLlib."""
