"""Customer reports: spending, bonus points, loyalty and duplicate accounts."""
