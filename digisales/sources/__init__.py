"""Reading the inputs and writing staged tables."""

from digisales.sources.tables import Inputs

__all__ = ["Inputs"]
