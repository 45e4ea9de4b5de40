"""Models trained on transactions: fraud scoring, client segmentation and client behaviour baselines."""
