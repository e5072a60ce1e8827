"""The referral jobs composed from the operators."""
