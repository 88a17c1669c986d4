"""The model dimension: segmentation model names, families and backbone depths."""

from __future__ import annotations

# Families and their size letters, in report order.
MODEL_FAMILIES = [("rv8", ["n", "s", "m", "l", "x"]), ("rv9", ["c", "e"]), ("rv11", ["n", "s", "m", "l", "x"])]

# Backbone depth (layers frozen for transfer learning) per family.
BACKBONE_DEPTH = {"rv8": 10, "rv9": 12, "rv11": 11}

MODEL_SUFFIX = "-seg"


def model_names() -> list[str]:
    """The 12 model names in family then size order, e.g. 'rv8n-seg'."""
    return [f"{fam}{size}{MODEL_SUFFIX}" for fam, sizes in MODEL_FAMILIES for size in sizes]


def model_family(name: str) -> str:
    for fam, sizes in MODEL_FAMILIES:
        for size in sizes:
            if name == f"{fam}{size}{MODEL_SUFFIX}":
                return fam
    raise KeyError(name)


def backbone_depths() -> dict[str, int]:
    """Model name -> backbone depth for the 12 models."""
    return {name: BACKBONE_DEPTH[model_family(name)] for name in model_names()}
