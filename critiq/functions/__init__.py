"""Column expressions and distributed numbering helpers shared by the operators."""

from critiq.functions.columns import (code_point_length, meets_fraction,
                                      usable_stars)
from critiq.functions.ranking import dense_index, position_in_group

__all__ = ["code_point_length", "dense_index", "meets_fraction",
           "position_in_group", "usable_stars"]
