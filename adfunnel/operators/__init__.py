"""DataFrame -> DataFrame transformations of the funnel and its checks."""
