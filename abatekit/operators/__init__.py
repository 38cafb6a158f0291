"""DataFrame -> DataFrame operators of the abatement model."""
