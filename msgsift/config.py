"""Run configuration, validation and config hashing."""

import hashlib
import json
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass

HAM, SPAM = LABELS = ("ham", "spam")
PREPROCESSING_MODES = ("none", "lemmatize", "stem", "lemma_then_stem")
VECTORIZER_MODES = ("tfidf_word_char", "count_word_char", "tfidf_plus_count")
LOGISTIC, TREES = MODEL_NAMES = ("logistic_regression", "boosted_trees")
METRICS = (
    "accuracy",
    "spam_precision",
    "spam_recall",
    "spam_f1",
    "weighted_f1",
    "pr_auc",
)
CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")
HASH_LENGTH = 12


@dataclass(frozen=True)
class RunConfig:
    """Settings for one training run, validated on construction."""

    data_path: str = "data/raw/spam.csv"
    output_dir: str = "artifacts/latest"
    random_state: int = 42
    test_size: float = 0.2
    preprocessing_mode: str = "none"
    use_placeholders: bool = True
    vectorizer_mode: str = "tfidf_word_char"
    svd_components: int = 300
    model_name: str = "logistic_regression"
    threshold: float = 0.5
    min_precision_for_recommendation: float = 0.95
    model_params: dict | None = None

    def __post_init__(self) -> None:
        checks = {
            "test_size": 0 < self.test_size < 1,
            "preprocessing_mode": self.preprocessing_mode in PREPROCESSING_MODES,
            "vectorizer_mode": self.vectorizer_mode in VECTORIZER_MODES,
            "svd_components": self.svd_components >= 1,
            "model_name": self.model_name in MODEL_NAMES,
        }
        invalid_settings = [
            f"{name}={getattr(self, name)!r}"
            for name, is_valid in checks.items()
            if not is_valid
        ]
        if invalid_settings:
            raise ValueError(f"Invalid settings: {', '.join(invalid_settings)}")

    @property
    def config_hash(self) -> str:
        return settings_hash(asdict(self))


DEFAULTS = RunConfig()


def canonical_json(settings: object) -> str:
    """Serialize to compact ASCII JSON with sorted keys, so equal settings produce identical output."""
    return json.dumps(settings, sort_keys=True, separators=(",", ":"))


def settings_hash(settings: object) -> str:
    return hashlib.sha256(canonical_json(settings).encode()).hexdigest()[:HASH_LENGTH]


def validate_choices(kind: str, names: Iterable[str], choices: Collection[str]) -> None:
    """Reject unknown mode, model or parameter names before any job starts."""
    unknown = [name for name in names if name not in choices]
    if unknown:
        raise ValueError(
            f"Unknown {kind} {', '.join(map(repr, unknown))}; choose from {', '.join(choices)}"
        )
