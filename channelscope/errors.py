"""Exceptions raised by channelscope."""


class ChannelScopeError(Exception):
    """Base class for all channelscope exceptions."""


class InputError(ChannelScopeError):
    """An input is missing, lacks a required column, or contains invalid data."""


class ModelError(ChannelScopeError):
    """A model or run cannot be found, fitted or applied."""


class NoTrainingRows(ModelError):
    """No labelled rows are available for training."""


class StorageError(ChannelScopeError):
    """No safe output location is available, or a write did not take effect."""
