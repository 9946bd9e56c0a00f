"""DataFrame transformations, and encoders fitted on historical products."""
