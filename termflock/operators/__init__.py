"""DataFrame operators that vectorize text, cluster the vectors and describe the clusters."""
