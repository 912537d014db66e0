"""Identity resolution: find records that refer to the same customer under different ids."""
