"""Models and end-to-end jobs: training, scoring, evaluation and recipes."""
