"""DataFrame transformations that turn raw tables into model-ready weekly series."""
