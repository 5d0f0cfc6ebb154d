"""Models trained on warehouse data. Training persists a model; scoring uses only the persisted model."""
