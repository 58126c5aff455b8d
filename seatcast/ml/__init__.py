"""MLlib pipelines for the standing classifier (A) and seconds regressor (B)."""
