-- The standard normal distribution function, by the rational approximation of Hart (1968).
lambda z: if(z > 0, 1, 0) + if(z > 0, -1, 1) * exp(-z * z / 2) * list_transform([least(abs(z), 40)], lambda x:
    ((((((3.52624965998911e-02 * x + 0.700383064443688e0) * x + 6.37396220353165e0) * x + 33.912866078383e0) * x
        + 112.079291497871e0) * x + 221.213596169931e0) * x + 220.206867912376e0)
    / (((((((8.83883476483184e-02 * x + 1.75566716318264e0) * x + 16.064177579207e0) * x + 86.7807322029461e0) * x
        + 296.564248779674e0) * x + 637.333633378831e0) * x + 793.826512519948e0) * x + 440.413735824752e0))[1]
