"""Storage for published tables, and for intermediate results in the cluster's shared folder."""
