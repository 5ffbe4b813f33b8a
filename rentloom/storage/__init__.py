"""Storage for job outputs and intermediate tables on the shared file system."""
