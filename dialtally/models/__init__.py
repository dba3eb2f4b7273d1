"""Models trained on call and billing history."""
