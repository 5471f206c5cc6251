"""The standard business reports, grouped by the kind of question they answer."""
