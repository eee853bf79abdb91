"""Sample geometries shared across tests."""

import random

import numpy as np

from tests.brute import box, ring

SQUARE = [[box(0, 0, 100, 100)]]
L_SHAPE = [[ring((0, 0), (100, 0), (100, 50), (50, 50), (50, 100), (0, 100))]]
DONUT = [[box(0, 0, 100, 100), box(25, 25, 75, 75)]]
DIAMOND = [[ring((50, 0), (100, 50), (50, 100), (0, 50))]]
# Squares with an outward spike, an inward spike, a self-intersecting corner and a hole formed by a self-touching ring.
SPIKED = [[ring((0, 0), (100, 0), (150, -30), (100, 0), (100, 100), (0, 100))]]
SLIT = [[ring((0, 0), (100, 0), (60, 40), (100, 0), (100, 100), (0, 100))]]
SELF_INTERSECTING = [[ring((0, 0), (110, 0), (100, -10), (100, 100), (0, 100))]]
SELF_TOUCHING = [
    [ring((0, 0), (50, 0), (30, 40), (70, 40), (50, 0), (100, 0), (100, 100), (0, 100))]
]

ORIGIN = (400_000, 900_000)


def rectangle(*corners):
    return [[box(*corners)]]


def random_degenerate_areas(seed, prefix, count, span=16, size=6):
    """Generate random areas on a grid so coarse that their rings often cross, touch and share edges.

    Three edge cases are appended: an empty geometry, a null geometry and a zero-area ring.
    """
    rng = random.Random(seed)

    def random_area():
        west, south = (start + rng.randint(0, span - size) for start in ORIGIN)

        def random_ring():
            vertex_indices = range(rng.randint(3, 6))
            return ring(
                *(
                    (west + rng.randint(0, size), south + rng.randint(0, size))
                    for _ in vertex_indices
                )
            )

        if rng.random() < 0.3:
            return rectangle(
                west, south, west + rng.randint(1, size), south + rng.randint(1, size)
            )
        return [
            [random_ring() for _ in range(rng.choice([1, 1, 2]))]
            for _ in range(rng.choice([1, 1, 2]))
        ]

    shapes = [
        *(random_area() for _ in range(count)),
        [],
        None,
        [[ring(ORIGIN, (ORIGIN[0] + 9, ORIGIN[1] + 9))]],
    ]
    return {f"{prefix}{i:02d}": shape for i, shape in enumerate(shapes)}


def non_empty_areas(areas):
    """Return the areas that are neither null nor empty."""
    return {code: shape for code, shape in areas.items() if shape}


def jagged_coast(vertices, seed=0, radius=50_000, angle_jitter=0.0):
    """Generate a ring of long, thin spikes; ``angle_jitter`` perturbs the vertex angles so that it self-intersects."""
    rng = np.random.default_rng(seed)
    angles = (
        (np.arange(vertices) + rng.normal(0, angle_jitter, vertices))
        * 2
        * np.pi
        / vertices
    )
    radii = radius * rng.uniform(0.7, 1, vertices)
    return ring(
        *np.rint([400_000 + radii * np.cos(angles), 900_000 + radii * np.sin(angles)])
        .T.astype(int)
        .tolist()
    )
