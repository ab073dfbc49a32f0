"""DataFrame transformations shared by the jobs, analytics and streaming queries."""
