"""A plain sequential feed parser (ElementTree), the yardstick for the Spark parser."""
import re, datetime as dt, decimal
import xml.etree.ElementTree as ET

def local(tag): return tag.split('}',1)[-1]
def attr(el, name):
    for k,v in el.attrib.items():
        if local(k)==name: return v
    return None
def blank(s): return s is None or s.strip()==''
def dec(s):
    try:
        d=decimal.Decimal(s.strip())
        if not d.is_finite(): return None
        return d.quantize(decimal.Decimal('0.000001'), rounding=decimal.ROUND_HALF_UP)
    except Exception: return None
def intg(s):
    try: return int(s.strip())
    except Exception: return None
def bdate(s):
    if s is None: return None
    s=s.strip()
    for f in ('%Y-%m-%d','%Y/%m/%d'):
        try: return dt.datetime.strptime(s,f).date()
        except Exception: pass
    return None
def cdate(s):
    if s is None or not re.fullmatch(r'\d{2}\.\d{2}\.\d{4}', s): return None
    try: return dt.datetime.strptime(s,'%d.%m.%Y').date()
    except Exception: return None
def comma(s):
    if s is None: return None
    s=s.strip()
    if ',' in s and '.' not in s:
        r=dec(s.replace(',','.'))
        if r is not None: return r
    return dec(s)

def parse_document(payload, known):
    if not known: return 'unknown_provider', []
    if blank(payload): return 'malformed', []
    try: root=ET.fromstring(payload.encode('utf-8'))
    except Exception: return 'malformed', []
    name=local(root.tag)
    items=[]  # (date, code, mult_raw, rate_raw)
    if name=='Envelope':
        blocks=[c for c in root if local(c.tag)=='Cube']
        inner=[b for o in blocks for b in o if local(b.tag)=='Cube']
        if not any(attr(b,'time') is not None for b in inner): return 'missing_container', []
        for b in inner:
            d=bdate(attr(b,'time'))
            for q in b:
                if local(q.tag)!='Cube': continue
                items.append((d, attr(q,'currency'), '1', attr(q,'rate'), dec))
    elif name=='kurzy':
        tab=[c for c in root if local(c.tag)=='tabulka']
        if not tab: return 'missing_container', []
        d=cdate(attr(root,'datum'))
        if d is None: return 'bad_date', []
        for t in tab[:1]:
            for r in t:
                if local(r.tag)!='radek': continue
                items.append((d, attr(r,'kod'), attr(r,'mnozstvi'), attr(r,'kurz'), comma))
    elif name=='DataSet':
        body=[c for c in root if local(c.tag)=='Body']
        cubes=[c for b in body[:1] for c in b if local(c.tag)=='Cube']
        if not any(attr(c,'date') is not None for c in cubes): return 'missing_container', []
        for c in cubes:
            d=bdate(attr(c,'date'))
            for q in c:
                if local(q.tag)!='Rate': continue
                m=attr(q,'multiplier')
                items.append((d, attr(q,'currency'), '1' if m is None else m, q.text, dec))
    else:
        return 'unknown_layout', []
    out=[]; bad=False
    for pos,(d,code,mr,rr,reader) in enumerate(items):
        rate=reader(rr) if rr is not None else None
        mult=intg(mr) if mr is not None else None
        if mult is None: bad=True
        if reader is dec and rate is None: bad=True
        if d is not None and not blank(code) and rate is not None and rate>0 and mult is not None and mult>0:
            out.append((pos, code.upper(), mult, rate, d))
    if bad: return 'bad_number', []
    if not out: return 'no_valid_rate', []
    return None, out
