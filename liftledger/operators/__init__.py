"""DataFrame transformations that turn raw orders into the input tables for estimation."""
