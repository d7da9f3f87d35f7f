"""DataFrame operators of the extract, reconciliation and write-back steps."""
