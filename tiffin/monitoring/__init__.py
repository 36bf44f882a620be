"""Load monitoring: watermarks, backlogs and source delivery metrics."""
