"""Feature configuration. It is saved with the outputs so that downstream jobs can use the same settings."""

import json
from dataclasses import asdict, dataclass, replace

from touchline.operators.elo import SERVING_RULES, TRAINING_RULES
from touchline.operators.form import FORM_WINDOW
from touchline.operators.replay import EloRules
from touchline.operators.scoring import SCORING_WINDOW


@dataclass(frozen=True)
class Recipe:
    """Elo parameters and window sizes for the form and scoring features.

    Serving features differ from training features in two ways: a match without a score counts as a home loss rather
    than a draw, and the scoring window covers the last days with recorded goals rather than the last matches.
    `as_in_training` removes this training/serving skew.
    """

    k: float = TRAINING_RULES.k
    home_advantage: float = TRAINING_RULES.home_advantage
    initial_rating: float = TRAINING_RULES.initial
    form_window: int = FORM_WINDOW
    scoring_window: int = SCORING_WINDOW
    as_in_training: bool = False

    def __post_init__(self) -> None:
        if min(self.form_window, self.scoring_window) < 1:
            raise ValueError(
                "the form window and the scoring window must each cover at least one match"
            )

    @property
    def reach(self) -> int:
        """Maximum lookback of the rolling features, in matches per team."""
        return max(self.form_window, self.scoring_window)

    @property
    def training_rules(self) -> EloRules:
        return EloRules(self.k, self.home_advantage, self.initial_rating)

    @property
    def serving_rules(self) -> EloRules:
        unplayed_score = (
            TRAINING_RULES if self.as_in_training else SERVING_RULES
        ).unplayed_score
        return replace(self.training_rules, unplayed_score=unplayed_score)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Recipe":
        return cls(**json.loads(text))


DEFAULT_RECIPE = Recipe()
