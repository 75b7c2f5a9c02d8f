"""Generic, skew-resistant DataFrame operators with no poker-specific logic."""
