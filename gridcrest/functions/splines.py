"""Cubic B-splines on evenly spaced knots (Eilers and Marx 1996), evaluated as Spark columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Spline:
    """A basis of ``size`` functions of ``position``, an expression that scales the covariate's range to [0, 1].

    A cyclic basis wraps around from 1 to 0. A non-cyclic basis extrapolates linearly outside the range.
    """

    name: str
    position: str
    size: int
    cyclic: bool = False

    @property
    def intervals(self) -> int:
        return self.size if self.cyclic else self.size - 3

    def entries(self) -> list[tuple[str, str]]:
        """Return the (index, value) columns that ``with_spline_bases`` adds for a row's four non-zero basis functions."""
        return [(f"{self.name}_i{k}", f"{self.name}_b{k}") for k in range(4)]

    def definitions(self) -> list[dict[str, str]]:
        """Return the SQL expressions for the ``entries`` columns, grouped into steps in dependency order."""
        (i0, b0), (i1, b1), (i2, b2), (i3, b3) = self.entries()
        scaled_position = f"{self.name}_place"
        t = f"{self.name}_t"

        def basis_index(k: int) -> str:
            return (
                f"IF({i0} < {self.size - k}, {k}, {k - self.size}) + {i0}"
                if self.cyclic
                else f"{k} + {i0}"
            )

        def outer_basis(s: str) -> str:
            cube = f"{s} * {s} * {s}"
            return "(1 / 6) * " + (
                cube
                if self.cyclic
                else f"IF({s} > 1, 3 * {s} - 2, IF({s} < 0, 0, {cube}))"
            )

        # Derive the inner two basis functions from the outer two: the four sum to 1 and reproduce linear functions.
        return [
            {scaled_position: f"coalesce({self.position}, 0D) * {self.intervals}"},
            {
                i0: f"coalesce(int(least(greatest({scaled_position}, 0), {self.intervals - 1})), 0)"
            },
            {
                t: f"{scaled_position} - {i0}",
                i1: basis_index(1),
                i2: basis_index(2),
                i3: basis_index(3),
            },
            {b0: outer_basis(f"(1 - {t})"), b3: outer_basis(t)},
            {b1: f"1 - {t} - 2 * {b0} + {b3}", b2: f"{t} + {b0} - 2 * {b3}"},
        ]


def tensor_entries(margins: Sequence[Spline]) -> list[tuple[str, str]]:
    """Return (index, value) expressions for the non-zero tensor product basis functions; the last margin varies fastest."""
    entries = margins[0].entries()
    for margin in margins[1:]:
        entries = [
            (f"({i} * {margin.size} + {j})", f"{a} * {b}")
            for i, a in entries
            for j, b in margin.entries()
        ]
    return entries


def with_spline_bases(df: DataFrame, splines: Sequence[Spline]) -> DataFrame:
    """Add the ``entries`` columns of each spline. Positions must not be null."""
    for step in zip(*(spline.definitions() for spline in splines)):
        df = df.selectExpr(
            "*",
            *(
                f"{expr} AS {name}"
                for column_exprs in step
                for name, expr in column_exprs.items()
            ),
        )
    return df
