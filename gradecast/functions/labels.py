"""Classification of event labels as active or passive interactions."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64


@dataclass(frozen=True)
class EventTaxonomy:
    """Classifies `event_name` by exact match. Unlisted labels are neither active nor passive.

    `active` maps each per-label count column to the label it counts. To support another platform,
    keep the column names of `PLATFORM_LABELS` and replace the labels.
    """

    active: Mapping[str, str | Column]
    passive: tuple[str | Column, ...]

    @property
    def labels(self) -> tuple[str, ...]:
        return (*self.active.values(), *self.passive)

    def hashed(self) -> Self:
        """Return the equivalent taxonomy for rows whose `event_name` is hashed with `xxhash64`."""
        return type(self)(
            {name: xxhash64(lit(label)) for name, label in self.active.items()},
            tuple(xxhash64(lit(label)) for label in self.passive),
        )

    def is_active(self) -> Column:
        return col("event_name").isin(*self.active.values())

    def is_passive(self) -> Column:
        return col("event_name").isin(*self.passive)

    def counts(self, weight: Column | None = None) -> dict[str, Column]:
        """Return aliased count aggregates for each class and active label, keyed by column name.

        `weight` is the number of actions each row represents, and defaults to one.
        """
        conditions = {
            "active_interactions": self.is_active(),
            "passive_interactions": self.is_passive(),
            **{name: col("event_name") == label for name, label in self.active.items()},
        }
        return {
            name: F.sum(
                when(condition, 1 if weight is None else weight).otherwise(0)
            ).alias(name)
            for name, condition in conditions.items()
        }


# Labels exactly as the French platform emits them. The last one has a curly apostrophe (U+2019).
PLATFORM_LABELS = EventTaxonomy(
    active={
        "assignments_submitted": "Travail de devoir remis",
        "questionnaires_submitted": "Questionnaire soumis",
        "files_uploaded": "Fichier déposé",
        "discussions_viewed": "Discussion consultée",
        "assignments_created": "Travail de devoir créé",
    },
    passive=(
        "Module de cours consulté",
        "Cours consulté",
        "Rapport de session consulté",
        "Statut du travail remis consulté",
        "Rapport d’évaluation utilisateur consulté",
    ),
)
