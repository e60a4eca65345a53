"""The six harvest jobs and the entry point that runs them."""
