"""Reading and writing topic logs in the envelope shape."""
