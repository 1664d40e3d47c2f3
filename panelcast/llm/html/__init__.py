"""Extract the main text of web pages using per-host wrapper induction."""

from panelcast.llm.html.wrappers import extract_main_text, induce_wrappers

__all__ = ["extract_main_text", "induce_wrappers"]
