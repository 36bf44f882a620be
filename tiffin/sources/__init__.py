"""Source readers for the order system and the bonus system."""
