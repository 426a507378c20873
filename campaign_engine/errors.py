"""Errors that a user can act on."""


class CampaignEngineError(Exception):
    """Base of all errors that the library raises on purpose."""


class InputError(CampaignEngineError):
    """An input is absent, lacks a column or holds one in an unusable type."""


class ModelError(CampaignEngineError):
    """A saved model is absent or unusable, or a fit did not converge."""


class SingleClassError(ModelError):
    """The training rows do not hold both buyers and non-buyers."""

    def __init__(self) -> None:
        super().__init__(
            "Training needs both buyers and non-buyers with finite features."
        )


class ConfigurationError(CampaignEngineError):
    """The session or a run folder is set up in a way that a job cannot work with."""
