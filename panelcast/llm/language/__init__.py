"""Language identification by Bayesian fusion of text, markup and URL signals."""

from panelcast.llm.language.fusion import (
    FusionSettings,
    identify_documents,
    identify_pages,
)
from panelcast.llm.language.text_model import TextModel

__all__ = ["FusionSettings", "TextModel", "identify_documents", "identify_pages"]
