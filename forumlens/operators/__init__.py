"""DataFrame transformations and the models that some of them fit."""
