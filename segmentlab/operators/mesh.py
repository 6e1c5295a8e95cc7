"""An adaptive mesh that summarises points in a bounded number of cells."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from segmentlab.operators.points import Grid, PointGroups, Split

# A scan adds at most NEW_CELLS cells to a mesh, and a mesh has at most MAX_CELLS.
NEW_CELLS = 8_192
MAX_CELLS = 4 * NEW_CELLS

# A scan splits the fewest cells that account for this fraction of the within-cell inertia.
SPLIT_FRACTION = 0.98

MAX_CUTS = 2.0**52
UNIFORM_VARIANCE = 1 / 12


class Mesh(NamedTuple):
    """Disjoint cells that cover all points, in layers that each belong to one grid."""

    layers: Sequence[tuple[Grid, PointGroups]]

    def cells(self) -> PointGroups:
        """Concatenate the cells of all layers."""
        return PointGroups(
            *map(np.concatenate, zip(*(cells for _, cells in self.layers)))
        )

    def hidden(self) -> np.ndarray:
        """Estimate the within-cell inertia lost by treating each cell as a single point."""
        cells = self.cells()
        return cells.sizes * np.square(cells.spans).sum(axis=1) * UNIFORM_VARIANCE

    def plan_splits(self) -> tuple["Mesh", list[Split]]:
        """Return the unsplit cells and the planned splits (none at the size or resolution limit)."""
        inertias = self.hidden()
        order = np.argsort(-inertias, kind="stable")
        n_to_split = 1 + int(
            inertias[order].cumsum().searchsorted(SPLIT_FRACTION * inertias.sum())
        )
        max_subcells = min(NEW_CELLS, MAX_CELLS - len(inertias)) // n_to_split
        split_mask = np.isin(np.arange(len(inertias)), order[:n_to_split])
        layer_ends = np.cumsum([len(cells.sizes) for _, cells in self.layers])

        unsplit_layers, splits = [], []
        for (grid, cells), layer_mask in zip(
            self.layers, np.split(split_mask, layer_ends)
        ):
            unsplit_layers.append((grid, cells.take(~layer_mask)))
            if layer_mask.any():
                splits.append(
                    Split(grid, cells.keys[layer_mask], grid.refined(max_subcells))
                )
        if max_subcells < 2 or any(
            split.finer.cuts.max() > MAX_CUTS for split in splits
        ):
            return self, []
        return Mesh(unsplit_layers), splits
