"""Runtime utilities shared by all jobs: file system access, scratch storage and DataFrame execution."""
