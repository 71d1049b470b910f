"""Models trained on the crash tables. Training and scoring both run on the cluster."""
