SELECT range::INT AS band_low FROM range(330, 660, 30)
